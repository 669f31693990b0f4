WITH w AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words
    FROM documents
), f AS (
    SELECT part, {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS s,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM w
), m AS (
    SELECT part, good, toxic, concat(CASE WHEN s.A THEN 'A' ELSE '' END, CASE WHEN s.B THEN 'B' ELSE '' END, CASE WHEN s.C THEN 'C' ELSE '' END,
                                     CASE WHEN s.D THEN 'D' ELSE '' END, CASE WHEN s.E THEN 'E' ELSE '' END) AS failed, count(*) AS n
    FROM f GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT part, filter_order, step, filter_order[step] AS own, n, good, toxic, failed, contains(failed, filter_order[step]) AS fails,
           len(translate(failed, filter_order[1:step - 1], '')) < len(failed) AS gone
    FROM m, orders, range(1, 6) r(step)
), counted AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (WHERE NOT fails AND NOT gone), 0) AS kept, coalesce(sum(n) FILTER (WHERE fails AND NOT gone), 0) AS removed,
           coalesce(sum(n) FILTER (WHERE fails AND gone), 0) AS redundant, coalesce(sum(n) FILTER (WHERE failed = own), 0) AS unique_fails,
           coalesce(sum(n) FILTER (WHERE fails AND NOT gone AND good), 0) AS good_lost,
           coalesce(sum(n) FILTER (WHERE fails AND NOT gone AND toxic), 0) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, * EXCLUDE (part, filter_order, step, own), sum(removed) OVER (PARTITION BY part, own) AS shapley
FROM counted
