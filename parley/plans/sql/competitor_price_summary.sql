-- competitor_price_summary
WITH o AS (
  SELECT DISTINCT dialog_id, transfer_country, transfer_commission, competitor_bank, fx_control_cost,
         transfer_currency, exchange_rate
  FROM price_mart
)
SELECT competitor_bank, transfer_country, count(*) AS n_offers, count(DISTINCT dialog_id) AS n_dialogs,
       min(transfer_commission) AS min_commission, max(transfer_commission) AS max_commission,
       avg(transfer_commission) AS avg_commission
FROM o GROUP BY competitor_bank, transfer_country
