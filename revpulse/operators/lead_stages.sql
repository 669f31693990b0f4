-- Derived stage of every distinct lead id.
SELECT l.lead_id,
       CASE
         WHEN NOT EXISTS (SELECT 1 FROM activities a WHERE a.lead_id = l.lead_id AND a.activity_ts IS NOT NULL) THEN 'Unengaged'
         WHEN NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.lead_id = l.lead_id) THEN 'Engaged'
         ELSE 'Converted to Opportunity' END AS lead_stage
FROM (SELECT DISTINCT lead_id FROM leads) l
