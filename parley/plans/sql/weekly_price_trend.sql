-- weekly_price_trend
WITH o AS (
  SELECT DISTINCT dialog_id, transfer_country, transfer_commission, competitor_bank, fx_control_cost,
         transfer_currency, exchange_rate
  FROM price_mart
), ld AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY loaded_at DESC) AS rn FROM dialogs
  ) WHERE rn = 1
)
SELECT date_trunc('week', ld.startedat)::DATE AS week_start, o.transfer_country, count(*) AS n_offers,
       count(DISTINCT o.dialog_id) AS n_dialogs, avg(o.transfer_commission) AS avg_commission
FROM o JOIN ld ON ld.object_id = o.dialog_id
WHERE ld.startedat IS NOT NULL
GROUP BY 1, 2
