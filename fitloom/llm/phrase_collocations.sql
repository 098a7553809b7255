WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
              translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
          FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces))
    GROUP BY lang, words
    HAVING count(*) >= 10
), cuts AS (
    SELECT whole.lang, whole.words, k, whole.f AS a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * whole.f * whole.f // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), containing AS (
    SELECT lang, words, max(f) AS longer
    FROM (SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM counts WHERE len(counts.words) = 3)
    GROUP BY lang, words
), survivors AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score
    FROM cuts LEFT JOIN containing USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM survivors JOIN totals USING (lang)
QUALIFY rank <= 2000
