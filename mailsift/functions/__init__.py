"""Row-level column expressions for paths, texts, terms and confusion counts."""
