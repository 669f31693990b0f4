-- Opportunity rows paired with lead rows of the same lead id, owner and won/lost flags.
SELECT o.opp_id, o.lead_id, o.amount, o.close_date, o.stage_name, l.rep_id,
       coalesce(o.stage_name ILIKE '%won%', false) AS is_won,
       coalesce(o.stage_name ILIKE '%lost%', false) AS is_lost
FROM opportunities o JOIN leads l ON l.lead_id = o.lead_id
