-- Every placement with the action of its upper-cased page.
-- uses: landing_lines
SELECT *, CASE WHEN page_cd IS NOT NULL THEN coalesce((
    SELECT max(f[2]) FROM landing_lines WHERE path = 'lookups/page_actions.csv' AND len(f) = 2 AND f[1] = upper(page_cd)
), 'OTH') END AS action_cd
FROM placements
