WITH
-- include: proteins/_pages.sql
, marked AS (
    SELECT *, if(n_results IS NULL, NULL, page_no) AS readable, max(readable) OVER (PARTITION BY fetch_id) AS last_page
    FROM json_pages
)
SELECT fetch_id, count(*) AS n_responses, count(n_results) AS n_readable,
       coalesce(sum(n_results), 0)::BIGINT AS n_records, last_page,
       coalesce(last_page >= 1 AND count(DISTINCT readable) FILTER (readable >= 1) = last_page
                AND count(page ->> '$.links.next') FILTER (readable = last_page) = 0, false) AS complete
FROM marked
GROUP BY fetch_id, last_page
