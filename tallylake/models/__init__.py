"""Per-tenant models, each trained only on that tenant's historical data."""
