"""Stream record codecs, raw-zone landing and continuous rollups."""
