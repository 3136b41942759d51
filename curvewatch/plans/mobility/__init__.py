"""Jobs for the community mobility report."""
