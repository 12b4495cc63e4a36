"""Layer tables, the pricing model, reports and the refresh jobs."""
