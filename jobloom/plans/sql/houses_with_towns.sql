-- Houses whose city is exactly a known town.
SELECT h.house_id, h.city, t.town_id, t.province FROM houses h JOIN towns t ON h.city = t.town
