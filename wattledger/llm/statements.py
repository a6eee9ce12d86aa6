"""DuckDB SQL reference implementations of the corpus queries, used to verify results in tests.

Only exactly computable columns are included; model-based and fuzzy-match columns are omitted.
"""

_WORDS_CTE = r"""
    WITH lowered AS (
        SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz') AS lower_text
        FROM documents
    ), texts AS MATERIALIZED (
        SELECT *, regexp_extract_all(lower_text, '[^\x20\x09-\x0D]+') AS words FROM lowered
    )
"""

UNIGRAM_SCORES_SQL = f"""{_WORDS_CTE}, tokens AS (
        SELECT row, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
            unnest(list_append(words, '')) AS token
        FROM texts
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY row, doc_id, held_out, n
"""

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5
"""

EXACT_NOTICES_SQL = rf"""{_WORDS_CTE}, split AS (
        SELECT row, doc_id, regexp_extract_all(lower_text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
        FROM texts
    ), numbered AS (
        SELECT row, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS place FROM split
    ), runs AS (
        SELECT row, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three,
            lead(word, 3) OVER w AS fourth
        FROM numbered WINDOW w AS (PARTITION BY row ORDER BY place)
    ), places AS (
        SELECT row, place, CASE
            WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
            WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
            WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
        FROM runs WHERE label IS NOT NULL
    )
    SELECT doc_id, len(w) AS n_words, count(place) AS n_base,
        min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN places USING (row)
    GROUP BY row, doc_id, len(w)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""{_WORDS_CTE}, numbered AS (
        SELECT row, doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM texts
    ), shingles AS (
        SELECT DISTINCT row,
            concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
        FROM numbered WINDOW w AS (PARTITION BY row ORDER BY place)
        QUALIFY place <= greatest(n - 2, 1)
    ), sizes AS (
        SELECT row, doc_id, count(shingle) AS n
        FROM texts LEFT JOIN shingles USING (row) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.row AS one, b.row AS other, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) WHERE a.row <> b.row GROUP BY ALL
        ) JOIN sizes a ON a.row = one JOIN sizes b ON b.row = other
        WHERE 100 * common >= 90 * (a.n + b.n - common)
    ), reached AS (
        WITH RECURSIVE walk AS (
            SELECT row, doc_id FROM sizes
            UNION SELECT other, doc_id FROM walk JOIN links ON one = row
        )
        SELECT row, min(doc_id) AS component_id FROM walk GROUP BY row
    )
    SELECT doc_id, n AS n_shingles, component_id,
        (SELECT count(*) FROM links WHERE one = row) AS n_links
    FROM sizes JOIN reached USING (row)
"""

TEXT_SIGNALS_SQL = rf"""{_WORDS_CTE}, split AS (
        SELECT row, doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w,
            list_filter(string_split(text, chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM texts
    ), windows AS (
        SELECT row, place, list(word) OVER (
            PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
        FROM (SELECT row, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split)
    ), repeated AS (
        SELECT row, place FROM windows WHERE len(run) = 8
        QUALIFY count(*) OVER (PARTITION BY row, run) > 1
    ), covered AS (
        SELECT row, count(DISTINCT place + step) AS n FROM repeated, range(8) t(step) GROUP BY row
    )
    SELECT doc_id, len(w) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (row)
"""
