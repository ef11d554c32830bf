"""Market analytics reports: spend, suppliers, prices, tenders, bidders and risk signals."""
