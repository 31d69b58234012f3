, r AS (
    SELECT strftime(review_creation_date, '%Y-%m') AS m,
           epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us
    FROM silver_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
SELECT m AS creation_month, count(*) AS reviews, quantile_cont(us, 0.5) / 3.6e9 AS median_hours,
       avg(CASE WHEN us <= 172800000000 THEN 1.0 ELSE 0.0 END) AS within_48h_share
FROM r GROUP BY 1
