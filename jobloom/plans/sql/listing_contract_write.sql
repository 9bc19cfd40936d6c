-- Listing changes under the export contract's names.
SELECT change_id AS change_ref, house_id AS house_ref, money AS price_text, changed_at FROM listing_versions
