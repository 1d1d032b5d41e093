SELECT DISTINCT * FROM depth_frequencies
WHERE isfinite(return_period) AND isfinite(depth) AND return_period > 0 AND depth > 0
