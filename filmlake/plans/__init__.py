"""Catalogue plans: modelling and normalisation layers, reports, checks, views and refresh jobs."""
