-- uses: bridged_delta
SELECT * FROM bridged_delta WHERE ts < TIMESTAMP '2024-02-11'
