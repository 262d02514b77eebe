-- price_spread_by_country
WITH o AS (
  SELECT DISTINCT dialog_id, transfer_country, transfer_commission, competitor_bank, fx_control_cost,
         transfer_currency, exchange_rate
  FROM price_mart
), b AS (
  SELECT transfer_country, competitor_bank, min(transfer_commission) AS low, max(transfer_commission) AS high
  FROM o GROUP BY transfer_country, competitor_bank
)
SELECT transfer_country, count(*) AS n_banks, min(low) AS min_commission, max(high) AS max_commission,
       arg_min(competitor_bank, (low, competitor_bank)) AS cheapest_bank, max(high) - min(low) AS spread
FROM b GROUP BY transfer_country
