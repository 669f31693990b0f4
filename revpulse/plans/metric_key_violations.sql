-- rep_id values of reps that are NULL or repeated, which refuse per-rep metric writes.
SELECT rep_id, CAST(count(*) AS BIGINT) AS n_rows FROM reps GROUP BY rep_id HAVING count(*) > 1 OR rep_id IS NULL
