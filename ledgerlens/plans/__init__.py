"""Query plans: the monthly reports, their building blocks and the analyses around them."""
