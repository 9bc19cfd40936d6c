-- Normalised status, room counts and price-cut flag.
SELECT change_id,
       CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('listed', 'under_offer', 'sold', 'withdrawn', 'relisted')
            THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) ELSE 'unknown' END AS status_clean,
       CASE WHEN regexp_full_match(rooms.bedrooms, '[0-9]+') THEN try_cast(rooms.bedrooms AS INTEGER) END AS bedrooms,
       CASE WHEN regexp_full_match(rooms.bathrooms, '[0-9]+') THEN try_cast(rooms.bathrooms AS INTEGER) END AS bathrooms,
       coalesce(regexp_matches(money, '^\s*-'), false) AS is_price_cut
FROM listing_versions
