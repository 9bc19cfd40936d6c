-- Every town paired with every tax band.
SELECT t.town_id, t.town, b.band_id, b.lower_eur, b.upper_eur FROM towns t CROSS JOIN tax_bands b
