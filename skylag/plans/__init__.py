"""Jobs over stored tables: the raw flight store, warehouse, features, model and scoring."""
