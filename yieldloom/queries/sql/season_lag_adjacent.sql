-- Season totals with those of the season directly before.
-- uses: season_totals
SELECT this.*,
    this.season_start - 1 - (
        SELECT max(season_start) FROM season_totals
        WHERE municipality = this.municipality AND season_start < this.season_start
    ) AS seasons_skipped,
    prev.rain_total AS prev_rain_total, prev.ndvi_mean AS prev_ndvi_mean
FROM season_totals this
LEFT JOIN season_totals prev ON prev.municipality = this.municipality AND prev.season_start = this.season_start - 1
