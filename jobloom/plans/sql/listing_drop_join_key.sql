-- Listing changes with their house's city and street.
SELECT lv.change_id, lv.house_id, lv.changed_at, h.city, h.street
FROM listing_versions lv JOIN houses h ON lv.house_id = h.house_id
