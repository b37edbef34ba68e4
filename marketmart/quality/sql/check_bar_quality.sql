-- Each bar with each rule that it breaks.
SELECT * FROM (
    SELECT symbol, full_date, unnest([
               if(open_price + high_price + low_price + volume IS NULL, 'missing_measure', NULL),
               if(open_price <= 0 OR high_price <= 0 OR low_price <= 0, 'not_positive', NULL),
               if(volume < 0, 'negative_volume', NULL),
               if(high_price < low_price, 'high_below_low', NULL),
               if(open_price > high_price OR open_price < low_price
                  OR close_price > high_price OR close_price < low_price, 'outside_range', NULL),
               if(cents >= 2 * previous_cents OR 2 * cents <= previous_cents, 'jump', NULL)
           ]) AS rule, close_price
    FROM bar_moves
)
WHERE rule IS NOT NULL
