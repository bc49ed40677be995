WITH tiers (tier, level) AS (VALUES ('bronze', 1), ('silver', 2), ('gold', 3), ('platinum', 4)),
closing AS (
    SELECT customer_id, date_trunc('month', _etl_loaded_at)::DATE AS month,
           lower(trim(arg_max_null(loyalty_tier, _etl_loaded_at), ' ')) AS spelt,
           date_trunc('month', arg_max_null(registration_date, _etl_loaded_at))::DATE AS registered
    FROM customer_staging
    GROUP BY customer_id, month
),
moves AS (
    SELECT month AS loaded, registered, lag(tier) OVER by_month AS from_tier, tier AS to_tier,
           level - lag(level) OVER by_month AS steps_up, row_number() OVER by_month = 1 AS is_first,
           is_first AND registered >= min(month) OVER () AS joined
    FROM closing LEFT JOIN tiers ON tier = spelt
    WINDOW by_month AS (PARTITION BY customer_id ORDER BY month)
)
SELECT if(joined, least(registered, loaded), loaded) AS month,
       CASE WHEN joined THEN 'joined' WHEN is_first THEN 'opening_balance'
            WHEN to_tier IS NULL THEN 'tier_lost' WHEN from_tier IS NULL THEN 'tier_found'
            WHEN steps_up > 0 THEN 'rose' ELSE 'fell' END AS move,
       from_tier, to_tier, count(*) AS customers, steps_up
FROM moves
WHERE is_first OR from_tier IS DISTINCT FROM to_tier
GROUP BY ALL
