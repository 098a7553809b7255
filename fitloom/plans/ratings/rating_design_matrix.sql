WITH
-- include: ratings/_ratings.sql
, cells AS (
    SELECT rating_id, origin, unnest(range(4)) AS field_no, unnest([user_id, movie_id, 0, 0]) AS number,
           unnest(['user_id_' || user_id, 'movie_id_' || movie_id, 'gender_' || gender,
                   'occupation_' || occupation]) AS feature
    FROM used LEFT JOIN viewers USING (user_id)
), layout AS (
    SELECT feature, (SELECT count(*) FROM genres) + row_number() OVER (ORDER BY field_no, number, feature) AS slot
    FROM (SELECT DISTINCT field_no, number, feature FROM cells WHERE origin = 'train' AND feature IS NOT NULL)
)
SELECT rating_id, slot, feature, 1::DOUBLE AS value FROM cells JOIN layout USING (feature)
UNION ALL
SELECT rating_id, 0, 'age', age_z FROM used JOIN people USING (user_id) WHERE age_z <> 0
UNION ALL
SELECT rating_id, place, genre, flag FROM used JOIN flags USING (movie_id) WHERE flag <> 0
