"""Business plans over the store-sales tables: reports, cleaning and KPIs,
forecasts, RFM scoring, load checks, the warehouse build and batch jobs."""
