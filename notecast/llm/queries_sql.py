"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

BALANCED_SHARDS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
placed AS (
    SELECT doc_id, size,
        ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""

QUALITY_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
runs AS (
    SELECT lang, unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS words
    FROM split, range(1, 4) AS sizes(size)
),
counts AS (SELECT lang, words, count(*) AS f FROM runs GROUP BY ALL),
sizes AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM candidates),
scored AS (
    SELECT c.lang, c.words, a, l.f AS l, r.f AS r,
        (1000000 * a::HUGEINT * a // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM cuts c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:k]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
),
hosts AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS inner_words, a AS host
    FROM candidates WHERE len(words) = 3
),
alone AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
    WHERE NOT EXISTS (
        FROM hosts h WHERE h.lang = s.lang AND inner_words = s.words AND 100 * host >= 50 * s.a
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM alone JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""

SECRET_COUNTS = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body FROM documents)
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(
        regexp_replace(body, '[^\x00-\x7F]', '~', 'g'),
        '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)',
        2
    ) IF len(value) >= 6]) AS n_assign,
    len(regexp_extract_all(body, 'AKIA[A-Z0-9]{16,}')) AS n_access,
    len(regexp_extract_all(body, '[0-9a-f]{24,}')) AS n_hex
FROM texts
"""
