"""Time-series weather reports. Hours are deduplicated unless a report states otherwise."""
