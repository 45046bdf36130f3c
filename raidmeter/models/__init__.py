"""Player models: strength, expected rates, play styles, next-spell prediction and scripted play."""
