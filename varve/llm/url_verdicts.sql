WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
-- The default vocabulary. Strict terms have no weight.
vocabulary AS (
    SELECT unnest(string_split(terms, ' ')) AS term, weight::DOUBLE AS weight
    FROM (VALUES ('casino casinos cialis hentai keygen porn porno viagra warez xxx', NULL),
                 ('bonus buy cash cheap click farm free hot track win x', 0.5),
                 ('ads adult bet bets crack dating loans lottery pills spam', 1.0),
                 ('betting escort jackpot nude payday poker sex slots', 1.5)) AS weighted(terms, weight)
),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(coalesce(try(url_decode(url)), url)), '\p{L}+') AS words
    FROM pages
),
ruled AS (
    SELECT page_id, r.host || r.path AS rule, r.verdict
    FROM located l JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
),
hits AS (
    SELECT page_id, sum(times) FILTER (weight IS NULL) AS strict_hits, count(weight) AS soft_terms,
           sum(weight) AS soft_weight, string_agg(term, ',' ORDER BY term) AS terms
    FROM (SELECT page_id, term, count(*) AS times FROM located, unnest(words) AS word(term) GROUP BY ALL)
    JOIN vocabulary USING (term)
    GROUP BY page_id
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(strict_hits > 0 OR soft_terms >= 2 AND soft_weight >= 1.5, 'block', 'allow')) AS verdict,
       coalesce(strict_hits, 0)::INTEGER AS strict_hits, coalesce(soft_terms, 0)::INTEGER AS soft_terms,
       coalesce(soft_weight, 0) AS soft_weight, coalesce(terms, '') AS terms
FROM located LEFT JOIN ruled USING (page_id) LEFT JOIN hits USING (page_id)
