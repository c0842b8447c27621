"""Writers: per-run CSV means, text lines, and tables."""
