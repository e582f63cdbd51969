-- First-attempt fetch errors per class, plus the total.
SELECT error_class, count(*) AS n_errors
FROM responses WHERE attempt = 1 AND error_class IS NOT NULL
GROUP BY ROLLUP (error_class)
