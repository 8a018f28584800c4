"""Reports on current sales: holidays, stores, growth, weekly series and economic factors."""
