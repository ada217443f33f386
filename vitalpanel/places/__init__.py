"""Cross-panel analysis: place name linking and source comparison."""
