-- Each change with its house's city and the town's province.
SELECT lv.change_id, lv.house_id, h.city, t.town_id, t.province, lv.changed_at
FROM listing_versions lv JOIN houses h ON lv.house_id = h.house_id JOIN towns t ON h.city = t.town
