-- Leads with opportunities but no timed activity, with owner and pipeline.
SELECT l.lead_id, l.rep_id, CAST(o.n AS BIGINT) AS opportunities, CAST(o.amt AS DECIMAL(16,2)) AS pipeline_amount
FROM (SELECT lead_id, max(rep_id) AS rep_id FROM leads GROUP BY 1) l
JOIN (SELECT lead_id, count(*) AS n, coalesce(sum(amount), 0) AS amt FROM opportunities GROUP BY 1) o ON o.lead_id = l.lead_id
WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.lead_id = l.lead_id AND a.activity_ts IS NOT NULL)
