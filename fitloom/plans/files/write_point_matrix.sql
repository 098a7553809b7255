SELECT x, y FROM points WHERE isfinite(x) AND isfinite(y)
