"""Standard reports: latest readings, alerts, rankings and exceedances."""
