-- uses: store_weeks
SELECT this.*, week.total_sales AS prior_week_sales, year.total_sales AS prior_year_sales,
       CASE WHEN prior_week_sales > 0 THEN (this.total_sales - prior_week_sales) / prior_week_sales END AS week_growth,
       CASE WHEN prior_year_sales > 0 THEN (this.total_sales - prior_year_sales) / prior_year_sales END AS year_growth
FROM store_weeks this
LEFT JOIN store_weeks week ON week.store_id = this.store_id AND week.dt = this.dt - 7
LEFT JOIN store_weeks year ON year.store_id = this.store_id AND year.dt = this.dt - 364
