"""Jobs for weather station readings: reports, time partitions and daily tables."""
