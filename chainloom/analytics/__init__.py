"""Reports on the loaded tables: holdings, history, fees, activity, audits and sketches."""
