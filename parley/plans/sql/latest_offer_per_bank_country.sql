-- latest_offer_per_bank_country
WITH ld AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY loaded_at DESC) AS rn FROM dialogs
  ) WHERE rn = 1
),
r AS (
  SELECT m.*, ld.startedat FROM price_mart m JOIN ld ON ld.object_id = m.dialog_id
  WHERE ld.startedat IS NOT NULL
), x AS (
  SELECT *, row_number() OVER (PARTITION BY competitor_bank, transfer_country
    ORDER BY startedat DESC, dialog_id DESC, loaded_at DESC, transfer_commission ASC) AS rn FROM r
)
SELECT competitor_bank, transfer_country, dialog_id, startedat, transfer_commission FROM x WHERE rn = 1
