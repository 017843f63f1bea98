SELECT strftime(observation_date, '%Y-%m') AS year_month, count(rate_pct) AS observations,
       avg(rate_pct) AS rate_30yr_fixed
FROM mortgage_rates
GROUP BY ALL
