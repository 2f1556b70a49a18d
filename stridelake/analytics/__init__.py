"""Analytics on customers, devices and cleaned sensor readings."""
