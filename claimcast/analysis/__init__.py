"""Actuarial analyses of the forecast's assumptions, accuracy and underlying portfolio."""
