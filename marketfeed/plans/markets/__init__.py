"""Market analyses over the stored trades: prices, venues, liquidations, trends and risk."""
