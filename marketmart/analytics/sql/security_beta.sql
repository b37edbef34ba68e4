-- Each security's regression on the day's mean return.
SELECT symbol, count(*) AS return_count,
       if(min(market) < max(market), regr_slope(move, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(move, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(move) < max(move), corr(move, market), NULL)
           AS correlation
FROM (SELECT *, avg(move) OVER (PARTITION BY full_date) AS market FROM bar_returns)
GROUP BY symbol HAVING count(*) >= 30
