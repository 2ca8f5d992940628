"""Machine learning models trained on the ledger. Training and scoring are deterministic."""
