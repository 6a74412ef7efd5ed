from chromaloom.cli import main

main()
