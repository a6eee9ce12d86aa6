-- uses: latest_generation
SELECT ts, generation_mw, area, generation_type, psr_type
FROM latest_generation JOIN production_types USING (psr_type)
