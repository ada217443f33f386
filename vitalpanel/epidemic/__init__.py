"""Reports, audits and models on the daily case and vaccination panels."""
