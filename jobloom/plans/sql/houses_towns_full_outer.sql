-- Houses and towns matched on city = town, unmatched rows of both sides kept.
SELECT h.house_id, h.city, t.town_id, t.town FROM houses h FULL OUTER JOIN towns t ON h.city = t.town
