"""Models, marts, reports, insights and audits composed from the operators."""
