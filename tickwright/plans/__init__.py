"""Multi-step jobs: the daily refresh, incremental merges and replays."""
