"""Writers for exports, JSON documents and keyed tables."""
