-- Session amounts with NaN as null.
SELECT id, source_system, page_no, page_pos, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(totalAmount.withoutTax) THEN NULL ELSE totalAmount.withoutTax END AS without_tax
FROM charging_sessions
