"""Reports on decoded records: feed health, vessel identity, tracks, harbours and traffic."""
