"""Writers: the dated daily FTE target and clean/quarantine splits."""
