"""Plan costing and schedule audits: apply the rules and costs of two
planning models (server placement, fire-truck scheduling) to tables of
submitted plans. Every plan is one row holding its arrays, so each check is
a per-row array expression and needs no shuffle."""
