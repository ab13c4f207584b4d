"""Budget plans: reshaping wide sheets, refreshing the expense table and applying monthly upserts."""
