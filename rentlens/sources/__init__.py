"""Reading the landing zone and landed documents; storing layered datasets."""
