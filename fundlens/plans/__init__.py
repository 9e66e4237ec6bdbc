"""Report plans: the four financial reports, their roll-ups and their outputs."""
