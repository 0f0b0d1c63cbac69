"""Jobs of the lake: silver cleaning, the gold table, the analyses, reports and refreshes."""
