-- Every harvest report with its yield.
-- uses: typed_harvests
SELECT report_id, season, municipality, region, yield_sc_ha FROM typed_harvests
