"""Bronze (staging) layer: loads files into all-string tables without trimming, casting or repairing values."""
